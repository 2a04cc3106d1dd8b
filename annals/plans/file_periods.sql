SELECT root_id, file_name, dataset, period FROM landed
