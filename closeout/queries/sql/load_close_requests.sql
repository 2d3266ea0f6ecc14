SELECT file_name, line_no, verdict, if(verdict = 'OK', number_text, NULL) AS acct_number,
    if(verdict = 'OK', type_text, NULL)::INTEGER AS acct_type, if(verdict = 'OK', status_text, NULL) AS status
FROM request_line
