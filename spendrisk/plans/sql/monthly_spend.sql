SELECT client_id, month, spend::DOUBLE AS spend FROM client_months
