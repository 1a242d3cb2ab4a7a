SELECT * EXCLUDE (io_kind) FROM $io_rates WHERE io_kind = 'filetype'
