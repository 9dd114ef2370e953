SELECT Source, Destination, File_Size, Row_Count, Time FROM run_audit
