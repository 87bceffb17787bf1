SELECT * FROM file_manifest ANTI JOIN landed_files USING (file_name)
