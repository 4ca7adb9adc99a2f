SELECT * FROM dump_tips
