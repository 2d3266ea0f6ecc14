SELECT number_text AS acct_number, count(*) OVER (PARTITION BY number_text) AS times_requested,
    file_name AS first_file, line_no AS first_line_no
FROM request_line WHERE verdict = 'OK'
QUALIFY row_number() OVER (PARTITION BY number_text ORDER BY file_name, line_no) = 1
