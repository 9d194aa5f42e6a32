SELECT path, header, sequence FROM records
