-- Each client's latest review that came to a decision.
SELECT client_id, high_risk
FROM expert_reviews
WHERE high_risk IS NOT NULL
WINDOW latest AS (PARTITION BY client_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC)
QUALIFY row_number() OVER latest = 1
