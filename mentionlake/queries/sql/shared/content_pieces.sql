regexp_split_to_array(content, '[\s\v\x{85}\p{Z}]+')
