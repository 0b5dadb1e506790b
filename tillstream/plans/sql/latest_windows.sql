FROM ({{windows_newest_first}}) WHERE position <= 20
