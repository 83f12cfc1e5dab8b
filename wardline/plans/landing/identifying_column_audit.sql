WITH named AS (
    SELECT file_key, records, unnest(header) AS column_name, generate_subscripts(header, 1) AS place
    FROM {{_screened_files}} WHERE reason IS NULL)
SELECT file_key, column_name, sum(len([1 FOR record IN records IF record[place] <> '']))::BIGINT AS values_dropped
FROM named
WHERE lower(column_name) IN ('nombre', 'apellido', 'apellidos', 'name', 'surname', 'dni', 'nie', 'nif', 'ssn', 'email',
                             'correo', 'telefono', 'telefono_movil', 'phone', 'mobile', 'direccion', 'address',
                             'domicilio')
GROUP BY ALL
