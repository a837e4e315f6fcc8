-- uses: timed_line
SELECT * FROM timed_line WHERE starts_with(file_name, 'app.log')
