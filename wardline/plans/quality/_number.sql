'^[\t-\r\x{85}\p{Z}]*([+-]?[0-9]+)(\.[0-9]+)?[\t-\r\x{85}\p{Z}]*$'
