SELECT * REPLACE (spend::DOUBLE AS spend) FROM client_months
