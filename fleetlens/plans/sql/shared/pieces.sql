-- The distinct backup pieces.
SELECT DISTINCT * FROM backup_files WHERE file_kind = 'piece'
