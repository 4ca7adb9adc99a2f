SELECT * FROM dump_checkin_entries
