SELECT root_id, dataset,
       rank() OVER (PARTITION BY root_id, dataset ORDER BY period DESC)::INTEGER AS load_order,
       file_name
FROM landed WHERE is_winner
