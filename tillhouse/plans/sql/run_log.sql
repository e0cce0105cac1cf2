WITH openings AS (
    SELECT * FROM etl_log_events WHERE status = 'Inicio' AND log_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY logged_at, event_id) = 1
), closings AS (
    SELECT * FROM etl_log_events WHERE status <> 'Inicio'
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY logged_at DESC, event_id DESC) = 1
)
SELECT log_id, o.process_name, coalesce(c.status, o.status) AS status, c.error_message,
       o.logged_at AS started_at, c.logged_at AS ended_at,
       date_diff('second', date_trunc('second', o.logged_at), date_trunc('second', c.logged_at))
           AS duration_seconds,
       c.rows_processed, c.rows_inserted, c.rows_updated, o.batch_id, o.user_name, o.host_name
FROM openings o LEFT JOIN closings c USING (log_id)
