SELECT file_id, is_sound,
       [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR name IN cells] AS names
FROM file_records
WHERE record_no = 1
