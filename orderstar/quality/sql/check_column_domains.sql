SELECT line_id, column_name, file_name, problem
FROM field_problems
