-- Per topic, the events and letters that all messages give, and those sent before mid-2025.
WITH {{message_verdicts}}
SELECT topic,
       count(DISTINCT f['event_id']) FILTER (stage IS NULL AND sent_at < '2025-07-01')
           AS events_before,
       count(DISTINCT f['event_id']) FILTER (stage IS NULL) AS events_after,
       count(stage) FILTER (sent_at < '2025-07-01') AS letters_before,
       count(stage) AS letters_after
FROM verdicts
GROUP BY topic
