SELECT process_name, year(started_at)::INT AS year, month(started_at)::INT AS month,
       count(*) AS runs, count(*) FILTER (status = 'Fin') AS finished,
       count(*) FILTER (status = 'Error') AS failed,
       count(*) FILTER (status = 'Inicio') AS unfinished,
       (sum(duration_seconds) FILTER (status = 'Fin'))::DOUBLE / nullif(finished, 0) AS mean_seconds,
       max(duration_seconds) FILTER (status = 'Fin') AS most_seconds,
       last(error_message ORDER BY ended_at, log_id) FILTER (status = 'Error') AS last_error
FROM $run_log
GROUP BY 1, 2, 3
