SELECT source_file, row_index, is_valid, reasons FROM {{_checked_rows}}
