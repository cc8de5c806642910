"""Where rows come from: delivered raw files, the landed delivery tables, and catalog tables and views."""
