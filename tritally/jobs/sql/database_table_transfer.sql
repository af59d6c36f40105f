SELECT * FROM ndw_facts
