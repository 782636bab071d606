SELECT {{ cleaning/amounts_as_doubles }} FROM ({{ plans/loaded_lines }})
