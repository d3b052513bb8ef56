SELECT event_id, claim_id, claim_amount, approved_amount,
       TRY_CAST(printf('%.4f', if(claim_amount > 0, approved_amount::DOUBLE / claim_amount, 0))
                AS DECIMAL(6, 4)) AS loss_ratio
FROM raw_claim_events
