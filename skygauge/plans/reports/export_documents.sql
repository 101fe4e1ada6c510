SELECT * EXCLUDE (origin) FROM report_documents WHERE origin = 'raw'
