-- The host files with their name and folder.
SELECT *, string_split(file_path, '/')[-1] AS name, string_split(file_path, '/')[-2] AS folder FROM host_files
