SELECT run_id, contains(regexp_extract(run_id, '[^.]*$'), 'UDI') AS valid FROM run_settings
