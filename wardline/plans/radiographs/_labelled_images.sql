SELECT radiograph_id, filepath, split_part(filepath, '/', 1) AS class_original,
       CASE class_original WHEN 'Normal' THEN 'Sana' WHEN 'COVID' THEN 'COVID-19' ELSE 'Neumonía' END AS class_target
FROM radiographs
WHERE class_original IN ('Normal', 'Viral Pneumonia', 'Lung_Opacity', 'COVID')
  AND split_part(filepath, '/', 2) = 'images'
  AND NOT list_contains(string_split(filepath, '/'), 'masks') AND regexp_matches(filepath, '(?i)\.(png|jpg|jpeg)$')
