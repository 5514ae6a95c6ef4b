"""Jobs on a mobile game's score log."""
