SELECT site, file_name, strftime(created_at, '%Y%m%d_%H%M%S') AS second_stamp, strftime(created_at, '%Y%m%d') AS day_stamp
FROM download_files
