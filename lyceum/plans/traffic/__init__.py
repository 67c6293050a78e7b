"""Jobs and reports over the behaviour log: feeds, visitors, pages, searches and errors."""
