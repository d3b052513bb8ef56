CASE WHEN total_annual_premium >= 500000 THEN 'PLATINUM'
     WHEN total_annual_premium >= 200000 THEN 'GOLD'
     WHEN total_annual_premium >= 50000 THEN 'SILVER'
     ELSE 'STANDARD' END
