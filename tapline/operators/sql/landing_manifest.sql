SELECT path, length, modification_time FROM landing_files WHERE length > 0
