SELECT run_id, status,
    (SELECT min(s.event_dt) FROM run_events s WHERE s.run_id = e.run_id AND s.status = 'STARTED') AS started_dt,
    if(status = 'SUCCESS', event_dt, NULL) AS completed_dt,
    (SELECT count(DISTINCT s.event_dt) FROM run_events s WHERE s.run_id = e.run_id AND s.status = 'STARTED')
        AS attempts,
    comments
FROM run_events e
QUALIFY row_number() OVER (
    PARTITION BY run_id
    ORDER BY event_dt DESC, status = 'SUCCESS' DESC, status = 'FAILED' DESC, status, comments NULLS LAST
) = 1
