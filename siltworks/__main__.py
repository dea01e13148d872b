from siltworks.cli import main

main()
