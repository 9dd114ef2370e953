SELECT source_file, line_no FROM meter_readings WHERE date = 'date'
