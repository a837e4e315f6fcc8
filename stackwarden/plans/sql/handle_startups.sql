SELECT * FROM log_line
WHERE starts_with(file_name, 'handle-plugin.log') AND contains(line, ' @ Loading ')
