SELECT source, ingest_month, len(delays) AS events,
       len(list_filter(delays, lambda delay: delay < 0)) AS early_events, prior_month_events,
       delays[(events * 50 + 99) // 100] AS p50_ms,
       delays[(events * 95 + 99) // 100] AS p95_ms,
       delays[(events * 99 + 99) // 100] AS p99_ms,
       delays[-1] AS max_ms
FROM (
    SELECT source, date_trunc('month', ingested_at)::DATE AS ingest_month,
           count(*) FILTER (event_timestamp < date_trunc('month', ingested_at)) AS prior_month_events,
           list_sort(list(
               floor((epoch_us(ingested_at) - epoch_us(event_timestamp)) * 0.001)::BIGINT)) AS delays
    FROM ({{all_events}})
    GROUP BY ALL
)
