"""jobscope: the technology job market in web-crawl data, as Spark jobs.

The package narrows a crawl's URL index to tech job ads, looks up the archived
pages behind them and answers job-market questions: who posts the most, how
volume moves by day, month and quarter, which languages and qualifications are
asked for, how many employers post rarely and how often entry-level roles ask
for experience.

Modules:
  sources    readers and writers (URL index, stored job index, CSV, Parquet, WARC files)
  functions  column expressions (dates, headers, charsets, HTML text, tokens)
  operators  DataFrame -> DataFrame operators (selection, market counts, page content)
  plans      whole jobs over a data folder: load, select, count, write
  streaming  the same jobs kept up to date from tables read as streams
"""
