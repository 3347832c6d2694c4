"""Named jobs over a folder of shop tables, each with reference SQL for its tests."""
