SELECT *, translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
FROM log_line WHERE starts_with(file_name, 'catalina.out') OR starts_with(file_name, 'cocoon.log')
