-- The listener logs that are named for a real date.
SELECT file_path, try_strptime(name[10:17], '%Y%m%d') AS log_day, strftime(log_day, '%Y-%m') AS log_month
FROM $named_files
WHERE regexp_full_match(name, 'listener_[0-9]{8}\.log') AND year(log_day) > 0
