SELECT client_id, current_age || ' years' AS age,
    '$' || format('{:,}', round_even(coalesce(yearly_income, 0), 0)::BIGINT) AS yearly_income,
    '$' || format('{:,}', round_even(coalesce(total_debt, 0), 0)::BIGINT) AS total_debt,
    printf('%.2f, %.2f', latitude, longitude) AS coordinates
FROM clean_profiles
