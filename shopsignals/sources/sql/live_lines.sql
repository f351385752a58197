SELECT * FROM parsed_lines WHERE feed <> 'stored'
