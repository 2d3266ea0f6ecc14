WITH paired AS (
    SELECT s.run_id, s.event_dt AS started_dt, e.event_dt AS ended_dt, e.status AS end_status
    FROM (FROM run_events WHERE status = 'STARTED') s
    LEFT JOIN (FROM run_events WHERE status IN ('SUCCESS', 'FAILED')) e
        ON e.run_id = s.run_id AND e.event_dt >= s.event_dt
    QUALIFY row_number() OVER (PARTITION BY s.run_id, s.event_dt ORDER BY e.event_dt, e.status DESC) = 1
)
FROM paired
WHERE coalesce(ended_dt, (SELECT max(event_dt) FROM run_events)) > started_dt + INTERVAL 60 MINUTES
