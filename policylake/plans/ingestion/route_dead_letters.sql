WITH {{message_verdicts}}
SELECT topic AS original_topic, msg_partition, msg_offset, stage, detail,
       -- Bytes that do not decode are cut into the longest runs that could start a character.
       coalesce(payload, array_to_string(list_transform(
           regexp_extract_all(hex(msg_value),
               '(?:C[2-F]|D.)[89AB].'
               || '|(?:E0[AB].|ED[89].|E[1-CEF][89AB].)(?:[89AB].)?'
               || '|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|..'),
           lambda run: coalesce(try(decode(unhex(run))), chr(65533))), '')) AS raw
FROM verdicts
WHERE stage IS NOT NULL
