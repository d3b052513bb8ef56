WITH submitted AS ({{claim_submissions}}),
quartiles AS (
    SELECT claim_type,
           list(claim_amount ORDER BY claim_amount)[(count(*) + 3) // 4] AS q1,
           list(claim_amount ORDER BY claim_amount)[(3 * count(*) + 3) // 4] AS q3
    FROM submitted
    GROUP BY claim_type
)
SELECT claim_id, claim_type, claim_amount, q1, q3, (claim_amount - fence)::BIGINT AS excess
FROM submitted
JOIN (SELECT *, q3 + 3 * (q3::HUGEINT - q1) AS fence FROM quartiles) USING (claim_type)
WHERE claim_amount > fence
