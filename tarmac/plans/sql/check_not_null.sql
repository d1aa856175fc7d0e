SELECT table_name, column_name, failures AS null_rows FROM {{source_quality_report}} r WHERE check_name = 'not_null'
