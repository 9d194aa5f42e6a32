SELECT path, line_no, line, n_fields FROM hit_checked WHERE NOT ok
