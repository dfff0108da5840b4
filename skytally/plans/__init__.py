"""Jobs: named plans that read a data folder and run the operators end to end."""
