-- Common table expressions that judge `payloads` (topic, msg_partition, msg_offset, payload)
-- against `known_topics` (topic). The last one, `verdicts`, adds stage, detail and the fields.
declared AS (
    SELECT topic, generate_subscripts(fields, 1) AS place,
           split_part(unnest(fields), ' ', 1) AS field,
           split_part(unnest(fields), ' ', 2) AS stored_as
    FROM (
        SELECT topic, ['event_id text', 'event_type text', 'event_timestamp timestamp'] || own AS fields
        FROM (VALUES
            ('policy_events', [
                'policy_number text', 'customer_id text', 'product_code text', 'product_name text',
                'coverage_amount bigint', 'annual_premium bigint', 'policy_start_date date',
                'policy_end_date date', 'agent_id text', 'channel text']),
            ('claim_events', [
                'claim_id text', 'policy_number text', 'customer_id text', 'claim_type text',
                'claim_amount bigint', 'approved_amount bigint', 'rejection_reason text',
                'days_to_process int']),
            ('premium_events', [
                'policy_number text', 'customer_id text', 'due_date date', 'payment_date date',
                'amount bigint', 'payment_method text', 'days_overdue int']),
            ('commission_events', [
                'policy_number text', 'customer_id text', 'agent_id text', 'premium_amount bigint',
                'commission_amount bigint', 'memo text'])
        ) AS formats(topic, own)
        SEMI JOIN known_topics USING (topic)
    )
),
objects AS MATERIALIZED (
    -- DuckDB also takes NaN, Infinity and trailing commas, so look for those outside strings.
    SELECT * FROM payloads
    WHERE json_valid(payload)
      AND regexp_matches(payload, '^\s*\{')
      AND NOT regexp_matches(
          regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
),
members AS (
    SELECT topic, msg_partition, msg_offset, m.key AS field, m.type, m.value ->> '$' AS text
    FROM objects, json_each(payload) AS m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY topic, msg_partition, msg_offset, m.key)
),
readings AS (
    SELECT topic, msg_partition, msg_offset, place, field, stored_as,
           CASE WHEN stored_as IN ('text', 'date') THEN if(type = 'VARCHAR', text, NULL)
                WHEN type = 'BOOLEAN' THEN if(text = 'true', '1', '0')
                WHEN regexp_full_match(text, '[+-]?[0-9]+')
                    THEN coalesce(TRY_CAST(text AS HUGEINT)::VARCHAR, text)
                WHEN type = 'DOUBLE' AND TRY_CAST(text AS DOUBLE) = floor(TRY_CAST(text AS DOUBLE))
                    THEN printf('%.0f', TRY_CAST(text AS DOUBLE) + 0)
           END AS value,
           CASE WHEN type IS NULL THEN 'missing'
                WHEN type = 'NULL'
                    THEN if(field IN ('rejection_reason', 'payment_date', 'memo'), NULL, 'null')
                WHEN value IS NULL THEN 'wrong_type'
           END AS problem,
           value IS NULL OR CASE stored_as
               WHEN 'date' THEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND value >= '0001' AND TRY_CAST(value AS DATE) IS NOT NULL
               WHEN 'timestamp'
                   THEN TRY_CAST(value AS DOUBLE) BETWEEN -62135596800000 AND 253402300799999
               WHEN 'bigint' THEN TRY_CAST(value AS BIGINT) IS NOT NULL
               WHEN 'int' THEN TRY_CAST(value AS INTEGER) IS NOT NULL
               ELSE true
           END AS fits
    FROM objects
    JOIN declared USING (topic)
    LEFT JOIN members USING (topic, msg_partition, msg_offset, field)
),
decoded AS (
    SELECT topic, msg_partition, msg_offset,
           map(list(field ORDER BY place), list(value ORDER BY place)) AS f,
           count(problem) AS field_errors,
           string_agg(field, ', ' ORDER BY place) FILTER (NOT fits) AS unfit_fields
    FROM readings
    GROUP BY ALL
),
examined AS (
    SELECT *,
           if(f['claim_amount']::DOUBLE > 0,
              TRY_CAST(printf('%.4f', f['approved_amount']::DOUBLE / f['claim_amount']::DOUBLE)
                       AS DECIMAL(6, 4)),
              0::DECIMAL(6, 4)) AS loss_ratio,
           concat_ws(', ', unfit_fields, if(loss_ratio IS NULL, 'loss_ratio', NULL)) AS unfit_columns,
           concat_ws('; ',
               CASE WHEN f['channel'] NOT IN ('AGENT', 'BANCASSURANCE', 'DIRECT', 'DIGITAL')
                    THEN 'unknown channel: ' || f['channel'] END,
               CASE WHEN f['coverage_amount']::DOUBLE <= 0 THEN 'coverage_amount must be positive' END,
               CASE WHEN f['annual_premium']::DOUBLE <= 0 THEN 'annual_premium must be positive' END,
               CASE WHEN f['claim_amount']::DOUBLE <= 0 THEN 'claim_amount must be positive' END,
               CASE WHEN f['event_type'] = 'CLAIM_APPROVED' AND f['approved_amount']::DOUBLE <= 0
                    THEN 'approved_amount must be positive for CLAIM_APPROVED' END,
               CASE WHEN topic = 'claim_events' AND f['event_type'] = 'CLAIM_REJECTED'
                         AND coalesce(f['rejection_reason'], '') = ''
                    THEN 'rejection_reason required for CLAIM_REJECTED' END,
               CASE WHEN f['amount']::DOUBLE <= 0 THEN 'amount must be positive' END,
               CASE WHEN topic = 'premium_events' AND f['event_type'] = 'PREMIUM_PAID'
                         AND coalesce(f['payment_date'], '') = ''
                    THEN 'payment_date required for PREMIUM_PAID' END,
               CASE WHEN f['days_overdue']::DOUBLE < 0 THEN 'days_overdue cannot be negative' END,
               CASE WHEN f['commission_amount']::DOUBLE <= 0
                    THEN 'commission_amount must be positive' END,
               CASE WHEN f['commission_amount']::DOUBLE > f['premium_amount']::DOUBLE
                    THEN 'commission_amount cannot exceed premium_amount' END
           ) AS rule_errors
    FROM decoded
),
verdicts AS (
    SELECT payloads.*, f, loss_ratio, rule_errors, unfit_columns,
           CASE WHEN objects.payload IS NULL THEN 'json_parse_error'
                WHEN f IS NULL THEN 'unknown_topic'
                WHEN field_errors > 0 THEN 'schema_validation'
                WHEN rule_errors != '' THEN 'business_validation'
                WHEN unfit_columns != '' THEN 'storage_validation'
           END AS stage,
           CASE stage
               WHEN 'unknown_topic' THEN topic
               WHEN 'schema_validation' THEN field_errors || ' error(s)'
               WHEN 'business_validation' THEN rule_errors
               WHEN 'storage_validation' THEN unfit_columns
           END AS detail
    FROM payloads
    LEFT JOIN objects USING (topic, msg_partition, msg_offset)
    LEFT JOIN examined USING (topic, msg_partition, msg_offset)
)
