SELECT root_id, dataset, period, file_name, files_for_period FROM landed WHERE is_winner
