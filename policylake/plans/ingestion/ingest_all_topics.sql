WITH {{message_verdicts}}
SELECT v.topic, v.msg_partition, v.msg_offset,
       CASE WHEN v.stage IS NOT NULL THEN 'rejected'
            WHEN stored.event_id IS NOT NULL THEN 'already_stored'
            WHEN winners.f IS NOT NULL THEN 'stored'
            ELSE 'duplicate' END AS outcome,
       v.stage, if(v.stage IS NULL, v.f['event_id'], NULL) AS event_id
FROM verdicts AS v
LEFT JOIN winners USING (topic, msg_partition, msg_offset)
LEFT JOIN (SELECT DISTINCT topic, event_id FROM ({{all_events}})) AS stored
    ON stored.topic = v.topic AND stored.event_id = v.f['event_id']
