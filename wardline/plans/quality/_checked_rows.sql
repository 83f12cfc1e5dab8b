WITH staged AS {{_present_rows}}
SELECT *, reasons = [] AS is_valid FROM staged JOIN {{_reasons}} USING (source_file, row_index)
