SELECT file_name, line_no, reason FROM checked_archive_lines WHERE reason IS NOT NULL
