WITH files AS (
    SELECT folder,
           [string_split(line, ',') FOR line IN regexp_split_to_array(history, '\r?\n') IF line <> ''] AS records
    FROM {{_models}} WHERE family = 'radiography'),
records AS (
    SELECT folder, records[1] AS header, unnest(records) AS cells, generate_subscripts(records, 1) AS line FROM files),
epochs AS (
    SELECT folder, try_cast(regexp_extract(cells[list_position(header, 'epoch')], '^\s*[+-]?\d+\s*$') AS INT) AS epoch,
           nullif(cells[list_position(header, 'phase')], '') AS phase,
           try_cast(cells[list_position(header, 'val_f1_macro')] AS DOUBLE) AS val_f1_macro
    FROM records WHERE line > 1 AND epoch IS NOT NULL AND isfinite(val_f1_macro)
    QUALIFY row_number() OVER (PARTITION BY folder, epoch ORDER BY line) = 1),
bests AS (SELECT *, max(val_f1_macro) OVER (PARTITION BY folder ORDER BY epoch) AS best_so_far FROM epochs),
counted AS (
    SELECT *, (row_number() OVER (PARTITION BY folder, best_so_far ORDER BY epoch) - 1)::INT AS epochs_without_improve,
           coalesce(phase = 'finetune' AND epochs_without_improve >= 5, false) AS stopped
    FROM bests),
kept AS (FROM counted QUALIFY epoch <= coalesce(min(epoch) FILTER (stopped) OVER (PARTITION BY folder), epoch))
SELECT *, epochs_without_improve = 0 AND best_so_far = max(best_so_far) OVER (PARTITION BY folder) AS is_checkpoint
FROM kept
