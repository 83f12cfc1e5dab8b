WITH uploads AS (SELECT radiograph_id, (uploaded_at AT TIME ZONE 'UTC')::DATE AS upload_date FROM radiographs),
calendar AS (
    SELECT unnest(generate_series(min(upload_date), max(upload_date), INTERVAL 1 DAY))::DATE AS upload_date
    FROM uploads),
days AS (SELECT upload_date, count(radiograph_id) AS images
         FROM calendar LEFT JOIN uploads USING (upload_date) GROUP BY ALL)
SELECT *, if(count(*) OVER week_before = 7, avg(images) OVER week_before, NULL) AS usual,
       coalesce(images < usual / 2, false) AS alert
FROM days WINDOW week_before AS (ORDER BY upload_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
