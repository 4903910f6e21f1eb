SELECT *, if(from_status IS NULL, 'bad_start', 'bad_move') AS problem
FROM {{status_moves}}
WHERE NOT if(from_status IS NULL, to_status = 'NEW',
             to_status = from_status OR to_status = 'CANCELLED'
             OR from_status = 'NEW' AND to_status = 'PAID'
             OR from_status = 'PAID' AND to_status = 'SHIPPED')
