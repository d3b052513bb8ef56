SELECT topic, events_after AS stored_rows, events_after AS stored_ids, letters_after AS dead_letters
FROM ({{replay_topics_from_start}})
