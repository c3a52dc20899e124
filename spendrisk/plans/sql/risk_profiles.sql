SELECT client_id, final_score, decision, risk_band, reasons, current_age,
    coalesce(yearly_income, 0) AS yearly_income, coalesce(total_debt, 0) AS total_debt,
    latitude, longitude
FROM assessments JOIN clean_profiles USING (client_id)
