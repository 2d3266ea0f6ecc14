SELECT 'TO_CLOSE' AS change_set, * FROM row_to_close
UNION ALL
SELECT 'TO_INSERT', * FROM row_to_insert
