SELECT top_risk_drivers.*, base_value, base_score, adjusted_score, final_score, decision, risk_band,
    reasons, current_age, yearly_income, total_debt, latitude, longitude
FROM top_risk_drivers JOIN publish_assessment USING (client_id)
WHERE client_id IN (SELECT client_id FROM score_requests)
