"""Table definitions and refresh jobs for each layer."""
