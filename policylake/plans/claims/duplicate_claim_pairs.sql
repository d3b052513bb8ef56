WITH submitted AS (SELECT * FROM ({{claim_submissions}}) WHERE claim_amount > 0)
SELECT a.claim_id AS claim_a, b.claim_id AS claim_b, policy_number,
       a.customer_id = b.customer_id AS same_claimant,
       abs(a.claim_amount - b.claim_amount) AS amount_gap,
       abs(epoch_us(a.event_timestamp) - epoch_us(b.event_timestamp)) // 1000000 AS gap_seconds
FROM submitted AS a JOIN submitted AS b USING (policy_number, claim_type)
WHERE a.claim_id < b.claim_id
  AND b.event_timestamp BETWEEN a.event_timestamp - INTERVAL 720 HOURS
                            AND a.event_timestamp + INTERVAL 720 HOURS
  AND amount_gap::HUGEINT * 20 <= greatest(a.claim_amount, b.claim_amount)
