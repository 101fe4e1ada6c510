SELECT file_id, network, metric, position, city FROM header_columns
