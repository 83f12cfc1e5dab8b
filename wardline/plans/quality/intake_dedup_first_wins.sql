SELECT source_file, row_index, pseudo_id,
       row_number() OVER (PARTITION BY pseudo_id ORDER BY received_at, source_file, row_index) = 1 AS kept,
       if(kept, NULL, 'duplicate_key:pseudo_id') AS reject_reason
FROM {{_present_rows}}
