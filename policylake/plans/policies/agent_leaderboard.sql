WITH agents AS (
    SELECT date_trunc('quarter', i.event_timestamp)::DATE AS report_quarter, i.agent_id,
           count(*) AS policies, sum(i.annual_premium)::BIGINT AS total_premium,
           count(*) FILTER (NOT active) AS ended_policies
    FROM ({{policy_issues}}) AS i JOIN ({{current_policies}}) USING (policy_number)
    WHERE i.agent_id IS NOT NULL
    GROUP BY ALL
)
SELECT report_quarter,
       (row_number() OVER (PARTITION BY report_quarter ORDER BY total_premium DESC, agent_id))
           ::INTEGER AS place,
       agent_id, policies, total_premium, ended_policies
FROM agents
QUALIFY place <= 10
